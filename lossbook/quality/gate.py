"""Quality gate that blocks publishing the marts if the fact table drops or duplicates claims."""

ROW_COUNT_MISMATCH = "ROW_COUNT_MISMATCH"
DUPLICATE_CLAIM_IDS = "DUPLICATE_CLAIM_IDS"

# Metrics for one run, keyed by profile: ``claims``, ``customers``, ``products`` and ``fact``.
QualityReport = dict[str, dict[str, int]]


class QualityGateError(RuntimeError):
    """The fact table failed the gate. ``check`` is the failed check; ``quality`` has the metrics."""

    def __init__(self, check: str, detail: str, quality: QualityReport) -> None:
        super().__init__(f"{check}: {detail}")
        self.check = check
        self.quality = quality


def enforce_quality_gate(quality: QualityReport) -> None:
    """Raise :class:`QualityGateError` unless the fact profile shows exactly one row per claim.

    Invalid values and unmatched claims never fail a run; they are reported and kept in the marts.
    """
    fact_profile = quality["fact"]
    if not fact_profile["row_count_reconciliation"]:
        detail = f"{fact_profile['raw_claim_count']} claims became {fact_profile['fact_row_count']} fact rows"
        raise QualityGateError(ROW_COUNT_MISMATCH, detail, quality)
    if duplicate_count := fact_profile["duplicate_claim_ids"]:
        raise QualityGateError(
            DUPLICATE_CLAIM_IDS,
            f"{duplicate_count} claim ids occur more than once",
            quality,
        )
