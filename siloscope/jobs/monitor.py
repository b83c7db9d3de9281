"""Job that replays the device control loop for the whole fleet."""

from pyspark.sql import DataFrame

from siloscope.functions import rules
from siloscope.operators import device
from siloscope.settings import MEASURES
from siloscope.sources import uploads
from siloscope.sources.storage import Workspace


def monitor_devices(samples: DataFrame, workspace: Workspace) -> DataFrame:
    """Write and return ``state_log``; also write the ``outbox`` and the uploaded ``readings``."""
    states = device.with_timers(device.sample_states(samples)).select(
        *device.SAMPLE_ID,
        *MEASURES,
        "fan_on",
        "status",
        "buzzer",
        "notified",
        "uploaded"
    )
    state_log = workspace.save("state_log", states)
    workspace.save_all(
        outbox=device.messages(state_log), readings=device.uploaded_readings(state_log)
    )
    return state_log


def write_outbox(samples: DataFrame, workspace: Workspace) -> DataFrame:
    """Write messages not suppressed by the cooldown to ``outbox`` for downstream delivery."""
    alarms = (
        device.sample_states(samples)
        .where(rules.is_alarm())
        .keep("sampled_at", "status")
    )
    return workspace.save(
        "outbox", device.messages(device.with_timers(alarms, upload=False).rows)
    )


def export_payloads(samples: DataFrame, workspace: Workspace) -> DataFrame:
    """Write the samples that are due for upload to ``payloads``, in the channel's wire format."""
    states = device.sample_states(samples).keep("sampled_at", *MEASURES)
    due_samples = device.with_timers(states, notify=False).where("uploaded")
    payloads = uploads.encode(due_samples.select(*device.SAMPLE_ID, *MEASURES)).drop(
        *MEASURES
    )
    return workspace.save("payloads", payloads)
