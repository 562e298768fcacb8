"""Append warehouse tables to an external relational database over JDBC.

Each Spark task opens its own connection and inserts its partition in
batches, so the export scales with the number of tasks; ``max_connections``
caps parallel connections by coalescing partitions first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def jdbc_append(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 1000,
    max_connections: int | None = None,
) -> None:
    """Append ``df`` to ``table`` at ``url`` in batches of ``batch_size`` rows.

    Connection settings (user, password, driver) come from the caller in
    ``properties``; nothing is embedded here.
    """
    out = df
    if max_connections is not None and df.rdd.getNumPartitions() > max_connections:
        out = df.coalesce(max_connections)
    props = dict(properties or {})
    props["batchsize"] = str(batch_size)
    out.write.jdbc(url=url, table=table, mode="append", properties=props)
