"""Event codes and column expressions for classifying events."""

from pyspark.sql import Column
from pyspark.sql.functions import col, when

# Codes as the tracking clients send them.
LOGIN_EVENT = "ztxx_dl"
SIGN_UP_EVENT = "ztxx_zc"
COURSE_VIEW_EVENT = "course_view"
CART_EVENT = "cart_add"
ORDER_EVENT = "order_submit"
PAYMENT_EVENT = "order_pay"
SUCCESS = "SUCCESS"
SIGN_UP_SUCCESS = "注册成功"
PLACEHOLDER_DEVICE = "0000000000000000"

# Fields required by ``is_login`` and ``is_sign_up``.
ACCOUNT_FIELDS = ("event_id", "extend7", "event_target_spare1", "event_target_spare2")


def is_non_empty(column_name: str) -> Column:
    """Check that the column is neither null nor empty. Intended for filters, where a null result counts as false."""
    return col(column_name) != ""


def null_if_empty(column_name: str) -> Column:
    """Replace empty strings with null so that aggregates skip them."""
    return when(is_non_empty(column_name), col(column_name))


def has_event_time() -> Column:
    return col("event_time").isNotNull()


def event_date() -> Column:
    return col("event_time").cast("date").alias("event_date")


def is_login_attempt() -> Column:
    return col("event_id").eqNullSafe(LOGIN_EVENT)


def is_login() -> Column:
    """Return whether the event is a successful login. Never null."""
    return is_login_attempt() & col("extend7").eqNullSafe(SUCCESS)


def is_failed_login() -> Column:
    """Return whether the event is a login attempt with an unsuccessful or missing result. Never null."""
    return is_login_attempt() & ~is_login()


def is_sign_up_attempt() -> Column:
    return col("event_id").eqNullSafe(SIGN_UP_EVENT)


def is_sign_up() -> Column:
    """Return whether the event is a successful sign-up, which clients report in three ways. Never null."""
    primary_result = col("event_target_spare1")
    secondary_result = col("event_target_spare2")
    succeeded = primary_result.isin(SUCCESS, SIGN_UP_SUCCESS) | (
        secondary_result == SUCCESS
    )
    return is_sign_up_attempt() & succeeded.eqNullSafe(True)


def is_payment() -> Column:
    """Return whether the event is a successful payment. Never null."""
    return col("event_id").eqNullSafe(PAYMENT_EVENT) & col("extend7").eqNullSafe(
        SUCCESS
    )


def price() -> Column:
    """Parse the price of an order event. Return null unless it is a plain unsigned decimal."""
    raw_price = col("extend3")
    return when(
        raw_price.rlike(r"\A\d+(\.\d+)?\z"), raw_price.try_cast("decimal(38, 12)")
    ).alias("price")
