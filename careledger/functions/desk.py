"""Business rules for the consultation desk.

Flags use three-valued logic: they are null when the underlying status or duration is unknown.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from careledger import rules
from careledger.functions.basics import (
    ColumnOrName,
    as_column,
    band_label,
    code_label,
    coalesce_zero,
)


def status_category(status: ColumnOrName) -> Column:
    """Map a consultation status to its category: the outcome if closed, otherwise the reason it is pending."""
    return code_label(status, rules.STATUS_CATEGORIES, rules.UNKNOWN_CATEGORY)


def status_flags(status: ColumnOrName) -> dict[str, Column]:
    """Return the resolved, closed-unresolved and stuck flags, keyed by column name."""
    status = as_column(status)
    return {
        "is_resolved": status == rules.DONE,
        "is_closed_unresolved": status.isin(*rules.LOST_STATUSES),
        "is_stuck": status.isin(*rules.OPEN_STATUSES),
    }


def stuck_reasons(status: ColumnOrName) -> dict[str, Column]:
    """Return one flag for each reason a consultation is still open, keyed by column name."""
    status = as_column(status)
    return {
        "payment_blocked": status.isin(*rules.PAYMENT_BLOCKED_STATUSES),
        "waiting_customer": status.isin(*rules.WAITING_CUSTOMER_STATUSES),
        "open_active": status.isin(*rules.ACTIVE_STATUSES),
    }


def lifecycle_stage(consultation_type: ColumnOrName) -> Column:
    """Map a consultation type to its treatment lifecycle stage."""
    return code_label(consultation_type, rules.LIFECYCLE_STAGES, rules.OTHER_STAGE)


def sla_bucket(hours: ColumnOrName, is_resolved: ColumnOrName) -> Column:
    """Return the resolution-time bucket; null only when ``is_resolved`` is false."""
    return F.when(
        F.coalesce(is_resolved, F.lit(True)), band_label(hours, rules.RESOLUTION_BANDS)
    )


def is_sla_breached(
    hours: ColumnOrName, is_resolved: ColumnOrName, sla_hours: float = rules.SLA_HOURS
) -> Column:
    """Return whether a consultation was resolved but exceeded the SLA target."""
    return as_column(is_resolved) & (as_column(hours) > sla_hours)


def resolved_hours() -> Column:
    """Return the resolution time of a modelled consultation, or null unless it is resolved."""
    return F.when(F.col("is_resolved"), F.col("calendar_resolution_hours"))


def has_valid_close_time() -> Column:
    """Return whether a staged consultation is closed, with a resolution timestamp at or after its opening."""
    is_closed = F.col("current_status").isin(*rules.CLOSED_STATUSES)
    return is_closed & (
        F.col("resolution_timestamp") >= F.col("consultation_timestamp")
    )


def is_repeat_contact(
    contact_count: ColumnOrName, threshold: int = rules.REPEAT_CONTACT_THRESHOLD
) -> Column:
    """Return whether the contact count for one issue reaches the threshold that indicates a process failure."""
    return as_column(contact_count) >= threshold


def contact_level(contact_count: ColumnOrName) -> Column:
    """Return an order's consultation count, capped at the repeat-contact threshold and treating null as 0."""
    return F.least(
        coalesce_zero(contact_count), F.lit(rules.REPEAT_CONTACT_THRESHOLD)
    ).cast("int")
