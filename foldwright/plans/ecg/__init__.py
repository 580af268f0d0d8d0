"""ECG signals: ingestion, printout digitization, scoring and export."""

from foldwright.plans.ecg.files import digitize_printouts, ingest_signals
from foldwright.plans.ecg.scoring import (
    align_recordings,
    signal_distance,
    snr_score,
    submission_export,
)

__all__ = [
    "align_recordings",
    "digitize_printouts",
    "ingest_signals",
    "signal_distance",
    "snr_score",
    "submission_export",
]
