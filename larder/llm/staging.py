"""Tables written part-way through a job, in the shared folder of the session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.session import run_folder


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet below the shared checkpoint folder and read it back.

    The result no longer depends on the plan that made it, so a lost executor costs
    a file read, and several readers share one computation.
    """
    path = run_folder(df.sparkSession, f"llm-{name}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


#: Ids up to which a set of them is sent to every task: 8 MB.
BROADCAST_IDS = 1_000_000


def rows_by_id(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Rows of ``docs`` whose doc_id is (``keep``) or is not among ``ids``, one bigint column.

    The ids are written and counted first; below ``BROADCAST_IDS`` no text is shuffled.
    """
    chosen = saved(ids.toDF("doc_id").distinct(), "ids")
    side = F.broadcast(chosen) if chosen.count() <= BROADCAST_IDS else chosen
    return docs.join(side, "doc_id", "left_semi" if keep else "left_anti")
