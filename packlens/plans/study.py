"""Resumable end-to-end pipeline for the monthly study.

Each output is written to ``<output_dir>/<circle>/<output>/attempt-<n>``. An attempt is committed
only once the sibling ``finished.json`` marker references it. A restart skips committed outputs,
ignores partial writes, and recomputes the rest in a new attempt.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from packlens.config import (
    CIRCLES,
    MINING_PARTITIONS,
    NOVEMBER_STUDY,
    USAGE_MEASURES,
    Study,
    validate_circles,
)
from packlens.feeds import Feeds
from packlens.operators.cleaning import rescale_units
from packlens.operators.combos import build_top_combo_report, size_order
from packlens.operators.scaling import compute_clipping_bounds, union_circles
from packlens.operators.segments import assign_segments, fit_kmeans_segments
from packlens.plans.inputs import baskets_of, load_kpi_rows
from packlens.plans.packs.patterns import basket_file_patterns
from packlens.session import (
    materialize,
    resolve_output_dir,
    run_concurrently,
    create_local_dataframe,
)
from packlens.sources import files
from packlens.sources.delimited import scan_baskets, scan_kpi_csv
from packlens.sources.landing import Source
from packlens.sources.sinks import write_basket_lines, write_delimited, write_csv_report

# Maps each per-circle output name to its reader.
READERS: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    "baskets": scan_baskets,
    "patterns": lambda spark, path: spark.read.parquet(path),
    "kpis": scan_kpi_csv,
    "combo_report": lambda spark, path: spark.read.csv(path, header=True),
    "segments": lambda spark, path: spark.read.parquet(f"{path}/rows"),
}


@dataclass(frozen=True)
class StudyOutputs:
    """Manages a study's persisted outputs and their commit markers."""

    spark: SparkSession
    root: str

    def receipt(self, circle: str, name: str) -> dict | None:
        """Return the output's commit marker (``attempt``, ``row_count``), or None if absent."""
        marker_path = f"{self.root}/{circle}/{name}/finished.json"
        return (
            files.read_json(self.spark, marker_path)
            if files.is_file(self.spark, marker_path)
            else None
        )

    def path(self, circle: str, name: str) -> str:
        """Return the directory of a committed output."""
        commit_marker = self.receipt(circle, name)
        if commit_marker is None:
            raise FileNotFoundError(
                f"{name} of {circle} is not finished in {self.root}"
            )
        return f"{self.root}/{circle}/{name}/{commit_marker['attempt']}"

    def read(self, circle: str, name: str) -> DataFrame:
        """Read a committed output as a DataFrame."""
        return READERS[name](self.spark, self.path(circle, name))

    def ensure(self, circle: str, name: str, write_fn: Callable[[str], None]) -> None:
        """Write and commit the output with its read-back row count, unless already committed."""
        if self.receipt(circle, name):
            return
        output_path = f"{self.root}/{circle}/{name}"
        attempt = (
            f"attempt-{len(files.glob(self.spark, f'{output_path}/attempt-*')) + 1}"
        )
        write_fn(f"{output_path}/{attempt}")
        row_count = READERS[name](self.spark, f"{output_path}/{attempt}").count()
        files.publish_json(
            self.spark,
            f"{output_path}/finished.json",
            {"attempt": attempt, "row_count": row_count},
        )


def monthly_study_run(
    spark: SparkSession,
    source: Source,
    *,
    circles: Iterable[str] = CIRCLES,
    study: Study = NOVEMBER_STUDY,
    mining_partitions: int = MINING_PARTITIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write baskets, patterns, KPIs, the combo report and segments per circle; return row counts.

    Rerun with the same ``output_dir`` to resume. Downstream stages read the persisted outputs of
    upstream stages, and segment features are scaled across all of the study's circles.
    """
    circles = validate_circles(circles)
    outputs = StudyOutputs(
        spark, resolve_output_dir(spark, output_dir, "monthly_study_run")
    )
    _store_circles(outputs, source, circles, study, mining_partitions)
    _store_segments(outputs, circles)
    rows = [
        (circle, name, outputs.receipt(circle, name)["row_count"])
        for circle in circles
        for name in READERS
    ]
    return create_local_dataframe(
        spark, rows, "circle string, output_name string, row_count bigint"
    )


def study_pack_sets(
    spark: SparkSession,
    source: Source,
    *,
    circles: Iterable[str] = CIRCLES,
    study: Study = NOVEMBER_STUDY,
    mining_partitions: int = MINING_PARTITIONS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the study through the combo report stage and return the resulting pack itemsets.

    Returns one row per circle and itemset (``pattern``) that is frequent, a top combo, or both.
    Frequent itemsets have ``freq``, the number of baskets containing them. Top combos have
    ``size``, the number of KPI rows with exactly that combo, and four KPI means. The output layout
    matches ``monthly_study_run``, so either job can resume from the other's committed outputs.
    """
    circles = validate_circles(circles)
    outputs = StudyOutputs(
        spark, resolve_output_dir(spark, output_dir, "study_pack_sets")
    )
    _store_circles(outputs, source, circles, study, mining_partitions)
    patterns_df, reports_df = (
        union_circles({circle: outputs.read(circle, name) for circle in circles})
        for name in ("patterns", "combo_report")
    )
    top_combos_df = reports_df.withColumnRenamed("rchg_p", "pattern")
    return patterns_df.join(top_combos_df, ["circle", "pattern"], "full").selectExpr(
        "circle",
        "pattern",
        "freq",
        "bigint(size) AS size",
        "double(total_og) AS total_og",
        "double(data_in_mb) AS data",
        "double(bonus_rchg_cnt) AS bonus_rchg_cnt",
        "double(net_arpu) AS net_arpu",
    )


def _store_circles(
    outputs: StudyOutputs,
    source: Source,
    circles: tuple[str, ...],
    study: Study,
    partitions: int,
) -> None:
    """Concurrently write the outputs that have no cross-circle dependencies."""
    spark = outputs.spark
    files.pin_settings(
        spark, outputs.root, source=source, circles=sorted(circles), study=study
    )
    mining_stage = partial(_store_baskets_and_patterns, partitions=partitions)
    run_concurrently(
        spark,
        *(
            partial(stage, outputs, Feeds(spark, source, [circle]), study)
            for stage in (_store_kpis_and_report, mining_stage)
            for circle in circles
        ),
    )


def _store_baskets_and_patterns(
    outputs: StudyOutputs, feeds: Feeds, study: Study, partitions: int
) -> None:
    (circle,) = feeds.circles

    def write_baskets(path: str) -> None:
        write_basket_lines(baskets_of(feeds.for_mining(), study), path)

    def write_patterns(path: str) -> None:
        baskets_path = outputs.path(circle, "baskets")
        patterns_df = basket_file_patterns(
            outputs.spark, baskets_path, mining_partitions=partitions
        )
        patterns_df.write.parquet(path)

    outputs.ensure(circle, "baskets", write_baskets)
    outputs.ensure(circle, "patterns", write_patterns)


def _store_kpis_and_report(outputs: StudyOutputs, feeds: Feeds, study: Study) -> None:
    (circle,) = feeds.circles

    def write_kpis(path: str) -> None:
        write_delimited(load_kpi_rows(feeds, study).drop("circle"), path)

    def write_report(path: str) -> None:
        report_df = build_top_combo_report(_load_pooled_kpis(outputs, [circle])).drop(
            "circle"
        )
        write_csv_report(report_df, path, size_order())

    outputs.ensure(circle, "kpis", write_kpis)
    outputs.ensure(circle, "combo_report", write_report)


def _store_segments(outputs: StudyOutputs, circles: tuple[str, ...]) -> None:
    if all(outputs.receipt(circle, "segments") for circle in circles):
        return
    pooled_df = materialize(_load_pooled_kpis(outputs, circles))
    bounds = compute_clipping_bounds(pooled_df, USAGE_MEASURES)

    def write_segments(circle: str, path: str) -> None:
        model = fit_kmeans_segments(pooled_df, bounds, [circle])
        model.save(outputs.spark, f"{path}/model.json")
        labelled_df = assign_segments(pooled_df, model).select(
            *pooled_df.columns, "segment"
        )
        labelled_df.write.parquet(f"{path}/rows")

    def ensure_segments(circle: str) -> None:
        outputs.ensure(circle, "segments", partial(write_segments, circle))

    run_concurrently(
        outputs.spark, *(partial(ensure_segments, circle) for circle in circles)
    )


def _load_pooled_kpis(outputs: StudyOutputs, circles: Iterable[str]) -> DataFrame:
    kpis_by_circle = {circle: outputs.read(circle, "kpis") for circle in circles}
    return rescale_units(union_circles(kpis_by_circle))
