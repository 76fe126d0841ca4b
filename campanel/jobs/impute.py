"""Resumable imputation job that saves the fitted imputer for reuse."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from campanel.operators.imputation.chained import MAX_ROUNDS, fit_chained
from campanel.operators.imputation.model import ChainedImputer
from campanel.operators.imputation.simple import Bounds
from campanel.plans.imputed import build_imputed_panel
from campanel.plans.panel import MEASURE_BOUNDS
from campanel.sources.folders import Folder, VersionLog
from campanel.sources.outputs import publish_parquet


def fit_and_save_imputer(
    panel: DataFrame,
    folder: str,
    bounds: Bounds = MEASURE_BOUNDS,
    max_rounds: int = MAX_ROUNDS,
) -> ChainedImputer:
    """Fit the imputer on a materialized panel, checkpointing to `folder` as rounds complete.

    If a checkpoint exists, fitting resumes after its last round. Only the models need to be saved, since they
    determine every imputed value. Raises `ValueError` if the checkpoint was fitted on different data.
    """
    log = _imputer_log(panel.sparkSession, folder)
    checkpoint = _read_imputer_checkpoint(log)
    n_saved_rounds = checkpoint.n_rounds if checkpoint else 0

    def save_checkpoint(imputer: ChainedImputer) -> None:
        nonlocal n_saved_rounds
        log.add(
            {"imputer": imputer.from_round(n_saved_rounds).to_document()},
            after=log.newest(),
        )
        n_saved_rounds = imputer.n_rounds

    return fit_chained(
        panel, bounds, max_rounds, resume=checkpoint, on_progress=save_checkpoint
    )


def load_imputer(spark: SparkSession, folder: str) -> ChainedImputer:
    """Load the imputer that `fit_and_save_imputer` saved in `folder`."""
    if (imputer := _read_imputer_checkpoint(_imputer_log(spark, folder))) is None:
        raise FileNotFoundError(f"there is no stored imputer in {folder}")
    return imputer


def impute_to_folder(
    panel: DataFrame,
    folder: str,
    bounds: Bounds = MEASURE_BOUNDS,
    max_rounds: int = MAX_ROUNDS,
) -> ChainedImputer:
    """Run or resume `fit_and_save_imputer`, then write the imputed panel to the `panel` subfolder."""
    imputer = fit_and_save_imputer(panel, folder, bounds, max_rounds)
    publish_parquet(
        Folder(panel.sparkSession, folder),
        {"panel": build_imputed_panel(panel, imputer)},
    )
    return imputer


def _imputer_log(spark: SparkSession, folder: str) -> VersionLog:
    return VersionLog(Folder(spark, f"{folder}/imputer"))


def _read_imputer_checkpoint(log: VersionLog) -> ChainedImputer | None:
    """Rebuild the imputer from incremental checkpoints, each holding only the rounds since the previous one."""
    deltas = [
        ChainedImputer.from_document(document["imputer"])
        for document in log.documents()
    ]
    return (
        reduce(lambda acc, delta: acc.extended(delta.models, delta.changes), deltas)
        if deltas
        else None
    )
