from gamekeep.sinks.refresh import JdbcTarget, ParquetTarget, replace_table, stage

__all__ = ["JdbcTarget", "ParquetTarget", "replace_table", "stage"]
