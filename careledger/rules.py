"""Business constants shared by all models, KPIs and controls.

Codes and labels are matched exactly: case, whitespace and Unicode normalization form all matter.
"""

from dataclasses import dataclass
from decimal import Decimal


@dataclass(frozen=True)
class Bands:
    """Labelled ranges for bucketing a numeric value."""

    up_to: dict[int, str]
    """Inclusive upper bounds in ascending order, mapped to their labels."""
    above: str
    missing: str | None = None


# Exchange rates in EUR per currency unit. Unlisted or null currencies are treated as EUR.
REPORTING_CURRENCY = "EUR"
EUR_RATES = {"CHF": Decimal("1.09")}

# Product and payment-status codes of the order system.
SUBSCRIPTION_PRODUCTS = ("occ_monthly", "occ_bimonthly")
SINGLE_PURCHASE_PRODUCT = "occ_once"
PAID = "paid"
PARTIALLY_PAID = "partially_paid"

# Invoice event type labels.
REVENUE_INVOICE = "Revenue Invoice"
REFUND_INVOICE = "Refund Invoice"
OTHER_INVOICE = "Others"

# Consultation desk status codes and their reporting categories.
DONE = "done"
LOST_STATUSES = ("canceled", "rejected")
PAYMENT_BLOCKED_STATUSES = (
    "paymentPending",
    "repurchasepaymentpending",
    "registrationpending",
)
WAITING_CUSTOMER_STATUSES = ("waitingfileupload", "waitingCustomerResponse")
ACTIVE_STATUSES = ("created",)
OPEN_STATUSES = ACTIVE_STATUSES + PAYMENT_BLOCKED_STATUSES + WAITING_CUSTOMER_STATUSES
CLOSED_STATUSES = (DONE, *LOST_STATUSES)
STATUS_CATEGORIES = {
    "terminal_success": (DONE,),
    "terminal_failure": LOST_STATUSES,
    "open_payment_blocked": PAYMENT_BLOCKED_STATUSES,
    "open_waiting_customer": WAITING_CUSTOMER_STATUSES,
    "open_active": ACTIVE_STATUSES,
}
UNKNOWN_CATEGORY = "unknown"

# Treatment lifecycle stages, mapped to their consultation types.
LIFECYCLE_STAGES = {
    "1_acquisition": ("initial",),
    "2_intake": ("imageUpload",),
    "3_treatment": ("checkin", "mid2mUpdate", "askYourDoctor"),
    "4_renewal": ("renewal",),
    "5_repurchase": ("repurchase",),
    "6_support": ("inquiry",),
}
OTHER_STAGE = "7_other"

# Reconciliation outcome labels.
INVOICE_WITHOUT_ORDER = "1. invoice_without_order"
REFUND_WITHOUT_ORDER = "2. refund_without_order"
MISSING_INVOICE = "3. missing_invoice"
CURRENCY_MISMATCH = "4. currency_and_revenue_mismatch"
REFUND_MISMATCH = "5. revenue_mismatch_refund"
NO_MISMATCH = "6. no_mismatch"
REVENUE_MISMATCH = "7. revenue_mismatch"

# Change feed operation codes. Any other code is treated as an update.
INSERT = "insert"
DELETE = "delete"

# Service-level targets.
SLA_HOURS = 72
BUSINESS_SLA_HOURS = 27
REPEAT_CONTACT_THRESHOLD = 3
INVOICE_GRACE_DAYS = 2

# Business hours of the consultation desk, Monday to Friday.
DESK_TIME_ZONE = "Europe/Berlin"
DESK_OPENS_AT_HOUR = 9
DESK_CLOSES_AT_HOUR = 18

# Dashboard bands, in days except for the last two, which are in calendar hours and business hours respectively.
PAYMENT_LAG_BANDS = Bands(
    {-1: "a. Invalid", 30: "b. 0-30 days", 60: "c. 31-60 days", 90: "d. 61-90 days"},
    above="f. 90+ days",
    missing="e. Unpaid",
)
INVOICE_LAG_BANDS = Bands(
    {30: "b. 0-30 days", 60: "c. 31-60 days", 90: "d. 61-90 days"},
    above="e. 90+ days",
    missing="a. not_invoiced",
)
RECEIVABLE_AGE_BANDS = Bands({30: "0-30", 60: "31-60", 90: "61-90"}, above="90+")
RESOLUTION_BANDS = Bands(
    {24: "a. same_day", 72: "b. within_3d", 168: "c. within_week"},
    above="d. over_week",
    missing="d. over_week",
)
BUSINESS_RESOLUTION_BANDS = Bands(
    {9: "same_day", 27: "within_3d", 45: "within_week"},
    above="over_week",
    missing="over_week",
)
