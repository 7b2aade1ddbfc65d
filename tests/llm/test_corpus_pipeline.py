import corpus_pipeline


def test_stages_on_made_up_documents(spark, tmp_path):
    """Junk goes, shared lines stay in one document, one copy stays, all else is packed."""
    shared = "This notice stands at the end of every page of the site."

    def prose(k):
        return " ".join(f"word{k}x{i}" for i in range(60))

    rows = [(k, prose(k) + "\n" + shared, "en", f"s{k % 3}", 0) for k in range(30)]
    rows += [(100, prose(1) + " end", "en", "s1", 0), (101, "too short", None, None, None), (102, None, "en", "s0", 0)]
    columns = "doc_id long, text string, lang string, source string, n_chars long"
    docs = spark.createDataFrame(rows, columns)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    kept = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns == [c.split()[0] for c in columns.split(", ")]
        kept.append([r.asDict() for r in docs.collect()])
    assert sorted(r["doc_id"] for r in kept[0]) == [*range(30), 100]
    assert [r["doc_id"] for r in kept[1] if shared in r["text"]] == [29]
    assert all(r["n_chars"] == len(r["text"]) for r in kept[1])
    assert sorted(r["doc_id"] for r in kept[2]) == list(range(30))
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in pieces.collect()} <= set(range(30))
