import unicodedata

import pytest
from pyspark.sql import functions as F

from gamekeep.functions.keys import composite_key, key_bytes, key_text, slug, stable_key

VECTORS = [
    ("Café Racer™", "cafe_racer", "7dcf0585-13db-3575-8410-cbf62476dea9"),
    ("  CAFE   racer ", "cafe_racer", "7dcf0585-13db-3575-8410-cbf62476dea9"),
    ("Star-Pilot 2", "starpilot_2", "48f390aa-fbf1-3f73-9ef8-022c116daa40"),
    ("Star Pilot 2", "star_pilot_2", "c9209447-15fa-3e7c-8ea1-95ed647ce404"),
    ("Rock & Roll", "rock_roll", "d5693cac-2ccb-3e35-bde4-d4f9c6455a0e"),
    ("a_b", "ab", "187ef443-6122-31cc-af40-dc2b92f0eba0"),
    ("\ta\nb\n", "a_b", "dbf08e00-b01f-358a-8a59-67753b43784f"),
    ("Straße Œuf Ø", "strae_uf", "d49b1f02-2783-3b34-80ab-867d7d1efaeb"),
    ("龍 2", "2", "c81e728d-9d4c-3f63-af06-7f89cc14862c"),
    ("星の旅", "", "d41d8cd9-8f00-3204-a980-0998ecf8427e"),
    ("Ⅶ Ａ", "", "d41d8cd9-8f00-3204-a980-0998ecf8427e"),
    (None, None, None),
]


def test_slug_and_key_vectors(spark):
    df = spark.createDataFrame([(v[0],) for v in VECTORS], "name string")
    got = df.select("name", slug(F.col("name")).alias("s")).select(
        "name", "s", stable_key(F.col("s")).alias("k")
    )
    rows = {r["name"]: (r["s"], r["k"]) for r in got.collect()}
    for name, s, k in VECTORS:
        assert rows[name] == (s, k), name


def test_composite_keys_skip_null_parts(spark):
    df = spark.createDataFrame(
        [("U1", None, None), ("S1", "7dcf0585-13db-3575-8410-cbf62476dea9", None), ("S5", None, None)],
        "a string, b string, r int",
    )
    got = df.select("a", stable_key(F.col("a")).alias("k1"), composite_key(F.col("a"), F.col("b")).alias("k2"))
    rows = {r["a"]: (r["k1"], r["k2"]) for r in got.collect()}
    assert rows["U1"][0] == "f89412c1-1bdc-3ab4-8f99-f92d5e9a3c5e"
    assert rows["S1"][1] == "7ccbbfde-23ed-3244-bdc9-9a3250cd8cd2"
    assert rows["S5"][1] == "79e6fb8f-b240-3b96-8892-4408f7dc4857"
    trophy = spark.createDataFrame([("7ccbbfde-23ed-3244-bdc9-9a3250cd8cd2", 0)], "c string, r int")
    key = trophy.select(composite_key(F.col("c"), F.col("r")).alias("k")).first()["k"]
    assert key == "71fc1d0d-59e2-3746-a9b0-27d805a72b11"


def _python_slug(x):
    keep = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789 \t\n\x0b\x0c\r")
    d = "".join(
        c for c in unicodedata.normalize("NFD", x) if not unicodedata.category(c).startswith("M") and c in keep
    )
    d = d.strip(" \t\n\x0b\x0c\r")
    out, in_ws = [], False
    for c in d:
        if c in " \t\n\x0b\x0c\r":
            in_ws = True
            continue
        if in_ws:
            out.append("_")
            in_ws = False
        out.append(c)
    return "".join(out).lower()


def test_slug_matches_unicode_model_on_every_bmp_letter(spark):
    # One string per assigned BMP character (surrogates and controls skipped),
    # each wrapped in ASCII text so the fold and the deletion are both exercised.
    chars = [
        chr(c)
        for c in range(0x20, 0x10000)
        if unicodedata.category(chr(c)) not in ("Cs", "Cn", "Co", "Cc")
    ]
    texts = [f"a{c}b {c}" for c in chars]
    df = spark.createDataFrame([(t,) for t in texts], "name string")
    got = {r["name"]: r["s"] for r in df.select("name", slug(F.col("name")).alias("s")).collect()}
    bad = [t for t in texts if got[t] != _python_slug(t)]
    assert not bad, bad[:10]


@pytest.mark.parametrize("text", ["", "U1", "ñ", "😀 emoji", "x" * 300])
def test_stable_key_is_uuid3_without_namespace(spark, text):
    import hashlib

    h = bytearray(hashlib.md5(text.encode("utf-8")).digest())
    h[6] = (h[6] & 0x0F) | 0x30
    h[8] = (h[8] & 0x3F) | 0x80
    hx = h.hex()
    want = f"{hx[:8]}-{hx[8:12]}-{hx[12:16]}-{hx[16:20]}-{hx[20:]}"
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(stable_key(F.col("t")).alias("k")).first()["k"] == want


def test_key_bytes_hold_the_whole_key(spark):
    keys = spark.range(200).select(stable_key(F.col("id").cast("string")).alias("k"))
    keys = keys.select("k", key_bytes(F.col("k")).alias("b"))
    assert keys.where(F.length("b") != 16).count() == 0
    assert keys.where(key_text(F.col("b")) != F.col("k")).count() == 0
    assert spark.range(1).select(key_text(key_bytes(F.lit(None).cast("string")))).first()[0] is None
