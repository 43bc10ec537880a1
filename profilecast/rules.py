"""Business rules: the values that identify signups, enrolments and card ownership.

A *business* is a product line (``sc``, ``kdt``, ``hh``). Every value here is matched exactly;
``audits.statuses`` reports near matches in the stored data.
"""

from dataclasses import dataclass
from datetime import date

# Default dates for the predefined reports.
REPORT_DATE = date(2025, 10, 28)
PREVIOUS_REPORT_DATE = date(2025, 10, 1)

# All input timestamps are wall-clock times in this time zone.
LOCAL_TIME_ZONE = "Asia/Seoul"


@dataclass(frozen=True)
class SignupRule:
    """Identifies a signup event type in an event log and defines its business attribution.

    The business is either the constant ``business`` or the value of the event property
    ``from_property``. A property value equal to ``ignore`` is treated as null.
    """

    log: str
    event_type: str
    business: str | None = None
    from_property: str | None = None
    ignore: str | None = None


SIGNUP_RULES = (
    SignupRule("events_a", "signup_completed", from_property="brand", ignore=""),
    SignupRule("events_a", "scc_signup_completed", business="sc"),
    SignupRule("events_a", "nbc_signup_completed", business="kdt"),
    SignupRule("events_a", "hh_signup_completed", business="hh"),
    SignupRule(
        "events_b", "main_signup_join_completed", from_property="business", ignore="sc"
    ),
)

# kdt statuses of an enrolled learner.
KDT_ENROLLED = ("최종합류", "최종합류 D1")
# kdt mart statuses that mark an ended course as completed: enrolled, or any job-search status.
KDT_MART_COMPLETED = (
    *KDT_ENROLLED,
    "취업 준비중",
    "취업 모수 제외",
    "취업포기",
    "지원중",
    "취업보류",
    "취업완료",
)
# Applications have one more job-search status, "job status submitted".
KDT_APPLICATION_COMPLETED = (*KDT_MART_COMPLETED, "취업현황제출")

# hh status of a paid enrolment.
HH_PAID_STATUS = "결제완료"

# Maps each table to the (column, value) pair that indicates a training subsidy card.
HAS_CARD_CONDITIONS = {
    "kdt_mart": ("has_card_yn", "true"),
    "card_status": ("status", "has_card"),
}
