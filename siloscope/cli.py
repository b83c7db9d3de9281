"""Command-line interface: ``python -m siloscope <command> --data <input> --out <folder>``."""

import argparse
import logging
import sys
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from siloscope.errors import JobError
from siloscope.jobs import anomalies, fans, forecast, ingest, monitor, outlook, refresh
from siloscope.models.controller_search import GENERATIONS
from siloscope.models.recurrent import Training
from siloscope.operators.features import feature_table
from siloscope.session import build_session
from siloscope.settings import CONTAMINATION, FORECAST_STEPS, LOOKBACK
from siloscope.sources.discovery import load_csv_files, load_pulls, load_readings
from siloscope.sources.storage import Workspace
from siloscope.sources.synthetic import generate_synthetic_readings
from siloscope.sources.tables import read_samples, read_table
from siloscope.streaming.anomalies import AnomalyScoring, RollingFeatures
from siloscope.streaming.climate import LatestState, Resample
from siloscope.streaming.device import AlertSessions, DeviceRules, Notifications
from siloscope.streaming.ingest import FeedUpsert, UploadIngest

log = logging.getLogger(__name__)

STREAMS = {
    "uploads": UploadIngest,
    "feeds": FeedUpsert,
    "device-rules": DeviceRules,
    "notifications": Notifications,
    "alert-sessions": AlertSessions,
    "resample": Resample,
    "latest-state": LatestState,
    "features": RollingFeatures,
    "anomalies": AnomalyScoring,
}


def _run_ingest(args: Namespace, out: Workspace) -> DataFrame:
    """Turn archived responses into a CSV snapshot and a latest copy."""
    pulls = load_pulls(out.spark, args.data)
    return ingest.ingest_feeds(pulls, out, args.results, args.days, args.output)


def _run_merge_feeds(args: Namespace, out: Workspace) -> DataFrame:
    """Upsert archived responses into the stored history."""
    readings = load_readings(out.spark, args.data)
    return ingest.merge_feeds(readings, load_pulls(out.spark, args.data), out)


def _run_load_csv(args: Namespace, out: Workspace) -> DataFrame:
    """Load CSV files, quarantining broken files and lines."""
    return ingest.load_csv(load_csv_files(out.spark, args.data), out)


def _run_merge_csv(args: Namespace, out: Workspace) -> DataFrame:
    """Compact overlapping CSV files into one history."""
    return ingest.merge_csv(load_csv_files(out.spark, args.data), out)


def _run_export(args: Namespace, out: Workspace) -> DataFrame:
    """Publish the stored history as a CSV snapshot and a latest copy."""
    return ingest.export_snapshot(load_readings(out.spark, args.data), out, args.output)


def _run_monitor(args: Namespace, out: Workspace) -> DataFrame:
    """Replay the device loop: states, notifications and uploads."""
    return monitor.monitor_devices(read_samples(out.spark, args.data), out)


def _run_anomalies(args: Namespace, out: Workspace) -> DataFrame:
    """Find and label abnormal readings with a forest per silo."""
    return anomalies.detect_anomalies(
        load_readings(out.spark, args.data), out, args.contamination
    )


def _run_subthreshold(args: Namespace, out: Workspace) -> DataFrame:
    """Tell what the anomaly detector finds while the fixed alarms stay silent."""
    readings = load_readings(out.spark, args.data)
    return anomalies.compare_with_alarms(readings, out, args.contamination)


def _run_train_detector(args: Namespace, out: Workspace) -> DataFrame:
    """Train and save one anomaly detector for the whole fleet."""
    features = feature_table(load_readings(out.spark, args.data))
    return anomalies.train_fleet_detector(
        features, out, contamination=args.contamination
    )


def _run_score(args: Namespace, out: Workspace) -> DataFrame:
    """Score readings with the detector saved in the output folder."""
    return anomalies.score_with_saved_detector(load_readings(out.spark, args.data), out)


def _run_forecast(args: Namespace, out: Workspace) -> DataFrame:
    """Forecast the climate and warn of mold."""
    readings = load_readings(out.spark, args.data)
    if args.model != "arima":
        training = None if args.model == "linear" else Training(epochs=args.epochs)
        predictions = forecast.forecast_next_readings(
            readings, out, training, args.lookback
        )
        if args.model != "both":
            return predictions
    return forecast.forecast_climate(readings, out, args.horizon)


def _run_outlook(args: Namespace, out: Workspace) -> DataFrame:
    """Warn before temperature and humidity together enter the mold zone."""
    readings = load_readings(out.spark, args.data)
    return outlook.forecast_mold_outlook(readings, out, args.horizon, args.lookback)


def _run_fans(args: Namespace, out: Workspace) -> DataFrame:
    """Recommend the best hysteresis setting for each silo."""
    policies = read_table(out.spark, args.policies or args.data, "fan_policies")
    return fans.optimise_fans(load_readings(out.spark, args.data), policies, out)


def _run_controllers(args: Namespace, out: Workspace) -> DataFrame:
    """Train fan controllers, compare them with the threshold and derive device settings."""
    if args.data:
        readings = load_readings(out.spark, args.data)
    else:
        log.warning("No data was given, so synthetic readings are used.")
        readings = generate_synthetic_readings(out.spark)
    if not args.evaluate_only:
        fans.train_controllers(readings, out, args.generations)
    controllers = fans.load_controllers(out, args.data)
    fans.derive_thresholds(controllers, out)
    return fans.evaluate_controllers(readings, controllers, out)


def _run_refresh(args: Namespace, out: Workspace) -> DataFrame:
    """Ingest, forecast, detect anomalies and tune the fans; resumes a stopped run."""
    policies = read_table(out.spark, args.policies or args.data, "fan_policies")
    return refresh.full_refresh(load_pulls(out.spark, args.data), policies, out)


def _run_stream(args: Namespace, out: Workspace) -> DataFrame:
    """Run a streaming job on the Parquet files that land in the data folder."""
    job = STREAMS[args.name](out)
    job.start(
        job.read_landing(args.data, args.max_bytes), args.every
    ).awaitTermination()
    return job.result()


def positive(text: str) -> int:
    if int(text) < 1:
        raise argparse.ArgumentTypeError("must be at least 1")
    return int(text)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="siloscope", description="Analyse silo telemetry."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name: str, handler: Callable, needs_data: bool = True) -> Callable:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.add_argument(
            "--data", required=needs_data, help="input folder or file"
        )
        subparser.add_argument(
            "--out", required=True, help="folder for results and models"
        )
        subparser.add_argument(
            "--show", type=int, default=10, help="result rows to print"
        )
        subparser.set_defaults(run=handler)
        return subparser.add_argument

    output_kwargs = {"help": "name of the snapshot, instead of the time of the run"}
    contamination_kwargs = {
        "type": float,
        "default": CONTAMINATION,
        "help": "expected share of anomalies",
    }
    policies_kwargs = {
        "help": "folder of the table fan_policies, if not the data folder"
    }
    horizon_kwargs = {
        "type": positive,
        "default": FORECAST_STEPS,
        "help": "20-minute bins to forecast",
    }

    add_argument = add_command("ingest", _run_ingest)
    add_argument(
        "--results", type=int, help="keep only the latest so many readings of each silo"
    )
    add_argument("--days", type=float, help="keep only the last so many days")
    add_argument("--output", **output_kwargs)
    add_command("merge-feeds", _run_merge_feeds)
    add_command("load-csv", _run_load_csv)
    add_command("merge-csv", _run_merge_csv)
    add_command("export", _run_export)("--output", **output_kwargs)
    add_command("monitor", _run_monitor)
    add_command("anomalies", _run_anomalies)("--contamination", **contamination_kwargs)
    add_command("subthreshold", _run_subthreshold)(
        "--contamination", **contamination_kwargs
    )
    add_command("train-detector", _run_train_detector)(
        "--contamination", **contamination_kwargs
    )
    add_command("score", _run_score)

    add_argument = add_command("forecast", _run_forecast)
    models = ["arima", "lstm", "both", "linear"]
    add_argument(
        "--model", choices=models, default="both", help="'both' runs arima and lstm"
    )
    add_argument(
        "--epochs", type=int, default=Training.epochs, help="most epochs for the lstm"
    )
    add_argument("--horizon", **horizon_kwargs)
    add_argument(
        "--lookback",
        type=positive,
        default=LOOKBACK,
        help="readings that lstm and linear see",
    )

    add_argument = add_command("outlook", _run_outlook)
    add_argument("--horizon", **horizon_kwargs)
    add_argument(
        "--lookback",
        type=positive,
        default=LOOKBACK,
        help="20-minute bins that the model sees",
    )

    add_command("fans", _run_fans)("--policies", **policies_kwargs)
    add_argument = add_command("controllers", _run_controllers, needs_data=False)
    add_argument(
        "--generations", type=int, default=GENERATIONS, help="length of the training"
    )
    add_argument(
        "--evaluate-only",
        action="store_true",
        help="use saved controllers without training",
    )
    add_command("refresh", _run_refresh)("--policies", **policies_kwargs)

    add_argument = add_command("stream", _run_stream)
    add_argument("name", choices=STREAMS)
    add_argument(
        "--every",
        help="keep running, with a batch at this interval, such as '2 seconds'",
    )
    add_argument("--max-bytes", type=int, help="most input per batch")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("siloscope").setLevel(logging.INFO)
    spark = SparkSession.getActiveSession() or build_session()
    try:
        args.run(args, Workspace(spark, args.out)).show(args.show, truncate=False)
    except JobError as error:
        print(f"siloscope: {error}", file=sys.stderr)
        return 1
    return 0
