"""Small hand-made tables, written as a folder that the jobs read."""

from skyfence.sources.tables import SCHEMAS, table_path


def write_tables(spark, folder, **tables):
    """Write each table from dicts of its columns; columns that a row lacks are null.  Returns the folder."""
    for name, rows in tables.items():
        schema = SCHEMAS[name]
        df = spark.createDataFrame([tuple(r.get(c) for c in schema.fieldNames()) for r in rows], schema)
        df.coalesce(1).write.parquet(table_path(str(folder), name))
    return str(folder)


def by_key(df, *names):
    """{first column: (other columns)} of a small result."""
    rows = df.select(*names).collect()
    out = {r[0]: tuple(r)[1:] for r in rows}
    assert len(out) == len(rows)
    return out
