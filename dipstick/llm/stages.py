"""Run a sequence of pipeline stages, with support for resuming an interrupted run."""

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from dipstick.llm.queries import read_table
from dipstick.sinks.publication import Outputs

log = logging.getLogger(__name__)

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def publish_stages(
    spark: SparkSession,
    stages: Sequence[tuple[str, Stage]],
    data_dir: str,
    out_dir: str,
    resume: bool = False,
) -> DataFrame:
    """Run the stages on ``documents`` in ``data_dir``, publish each under its name, and return the final output.

    Each output records its ``source``: ``data_dir`` or the exact output directory of the previous
    stage. With ``resume``, a stage whose source is unchanged is read instead of recomputed, so
    rerunning a stage also reruns all downstream stages. Changes to the input tables or to a stage's
    code are not detected. Empty input produces empty outputs.
    """
    outputs = Outputs(spark, out_dir)
    docs = read_table(spark, data_dir, "documents")
    source = data_dir
    for name, stage in stages:
        output = outputs[name]
        is_done = resume and output.notes.get("source") == source
        docs = (
            output.read()
            if is_done
            else output.replace(stage(spark, docs, data_dir), source=source)
        )
        (source,) = output.folders
        log.info(
            "%s %s %d rows in %s.",
            name,
            "already had" if is_done else "wrote",
            docs.count(),
            source,
        )
    return docs
