"""Registry of training runs. The active model comes from the latest run that saved both its model and its report."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from typing import Any, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.models.base import Model
from quayside.models.counted_trees import BinnedForestModel
from quayside.models.logistic import LogisticModel
from quayside.models.mllib import MLlibModel
from quayside.operators.features import Preparation
from quayside.runtime import create_local_dataframe
from quayside.sources.store import Commit, Store

MODEL_FILE = "model/model.json"
MODEL_KINDS = {
    model.kind: model for model in (BinnedForestModel, LogisticModel, MLlibModel)
}
RUN_SCHEMA = "run_id int, status string, started_at timestamp, finished_at timestamp, error string"
STATUS_SCHEMA = (
    "status string, latest_run int, started_at timestamp, finished_at timestamp, error string, report_run int, "
    "candidate string, n_samples bigint, n_test bigint, best_params string, cv_score double, test_accuracy double, "
    "auc double, roc_points array<struct<fpr: double, tpr: double>>"
)


class NoModelError(LookupError):
    """Raised when scoring is requested before any training run has succeeded."""


class SavedRun(NamedTuple):
    run_id: int
    model: Model
    report: DataFrame


class ModelRegistry:
    """Tracks each training run as a store commit, so a failed run leaves the previous model active."""

    def __init__(self, store: Store) -> None:
        self.store = store

    @contextmanager
    def run(self, **notes: Any) -> Iterator[Commit]:
        """Record a run's start time, end time and any error. The caller saves the model and the ``report`` table."""
        with self.store.commit(**notes) as run:
            self.store.files.create_json(
                run.folder("started.json"), {"started_at": _now()}
            )
            try:
                yield run
            except Exception as error:
                failure = {
                    "status": "error",
                    "finished_at": _now(),
                    "error": f"{type(error).__name__}: {error}",
                }
                self.store.files.create_json(run.folder("failed.json"), failure)
                raise
            run.notes.update(status="done", finished_at=_now())

    def save_model(self, run: Commit, model: Model) -> None:
        payload = {
            "kind": model.kind,
            "preparation": model.preparation.to_dict(),
            "model": model.save(run),
        }
        self.store.files.create_json(run.folder(MODEL_FILE), payload)

    def has_model(self, **notes: Any) -> bool:
        """Return whether there is an active model whose commit metadata matches ``notes``."""
        run = self._latest_good_run()
        return run is not None and run.has(**notes)

    def current(self) -> SavedRun:
        """Load the active model and its report from storage."""
        run = self._latest_good_run()
        if run is None:
            raise NoModelError(
                f"No model has been saved to {self.store.path}; train one first."
            )
        payload = self.store.files.read_json(run.folder(MODEL_FILE))
        model = MODEL_KINDS[payload["kind"]].load(
            run, Preparation.from_dict(payload["preparation"]), payload["model"]
        )
        return SavedRun(run.number, model, run.read("report"))

    def runs(self) -> DataFrame:
        """Return one row per run. The status is ``done``, ``error``, or ``training`` if no end has been recorded."""
        return create_local_dataframe(
            self.store.spark,
            [self._describe(run_id) for run_id in self.store.attempts()],
            RUN_SCHEMA,
        )

    def status(self) -> DataFrame:
        """Return one row with the latest run's status and the active model's report, using only persisted state.

        The status is ``idle`` before the first run. An in-progress or failed run leaves the report unchanged.
        """
        row = {"status": "idle"}
        if attempts := self.store.attempts():
            row = self._describe(attempts[0]) | {"latest_run": attempts[0]}
        if run := self._latest_good_run():
            row |= run.read("report").where("is_best").first().asDict() | {
                "report_run": run.number
            }
            if "roc" in run.tables:
                roc_df = (
                    run.read("roc")
                    .where(F.col("candidate") == row["candidate"])
                    .select("slot", "fpr", "tpr")
                )
                row["roc_points"] = [point[1:] for point in sorted(roc_df.collect())]
        return create_local_dataframe(self.store.spark, [row], STATUS_SCHEMA)

    def report(self) -> dict[str, DataFrame]:
        """Return the tables from the active model's run: ``report``, ``cv_results``, ``confusion`` and ``roc``."""
        run = self._latest_good_run()
        return {name: run.read(name) for name in run.tables} if run else {}

    def _describe(self, run_id: int) -> dict[str, Any]:
        files = self.store.files
        notes = next(
            (
                commit.notes
                for commit in self.store.commits()
                if commit.number == run_id
            ),
            {},
        )
        row = {"run_id": run_id, "status": "training"} | notes
        for path in (
            f"{self.store.folder(run_id)}/{name}.json" for name in ("started", "failed")
        ):
            row |= files.read_json(path) if files.exists(path) else {}
        return row | {
            name: datetime.fromisoformat(row[name])
            for name in row
            if name.endswith("_at")
        }

    def _latest_good_run(self) -> Commit | None:
        def is_complete(run: Commit) -> bool:
            return all(
                self.store.files.exists(run.folder(artifact))
                for artifact in (MODEL_FILE, "report")
            )

        return next(filter(is_complete, self.store.commits()), None)


def _now() -> str:
    return datetime.now(timezone.utc).isoformat()
