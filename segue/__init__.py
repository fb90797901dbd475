"""Item-to-item music recommendation, evaluation and model maintenance on Apache Spark."""

from segue.evaluation.metrics import leave_one_out
from segue.operators.events import InvalidEventsError, to_interactions
from segue.plans.batch_run import run_batch
from segue.plans.datasets import load_and_validate
from segue.plans.experiments import run_suite, run_sweep, run_tracked
from segue.plans.ledger import RunLedger
from segue.recommend.model import Model, Recommender, fit_model
from segue.session import build_session
from segue.settings import Settings

__all__ = [
    "InvalidEventsError",
    "Model",
    "Recommender",
    "RunLedger",
    "Settings",
    "build_session",
    "fit_model",
    "leave_one_out",
    "load_and_validate",
    "run_batch",
    "run_suite",
    "run_sweep",
    "run_tracked",
    "to_interactions",
]
