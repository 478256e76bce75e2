"""The 27 model features, defined as SQL expressions over a payment row.

In addition to the payment columns, they use two fitted values, ``type_code`` and ``large_amount``, supplied by
``operators.features.FeatureState``. Inputs are never imputed: a comparison with a missing value is false,
and only the final feature value is replaced with 0 if it is missing or infinite.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgersift.functions.literals import collection_literal

# Business constants: high-risk payment types, the merchant account prefix, the night hours, the
# first weekend day of a seven-day cycle, the balance mismatch tolerance and the high-value threshold.
TRANSFER, CASH_OUT = "TRANSFER", "CASH_OUT"
MERCHANT_PREFIX = "M"
NIGHT_FROM, NIGHT_TO = 22, 5
WEEKEND_START_DAY = 5
BALANCE_TOLERANCE = 0.01
HIGH_VALUE_THRESHOLD = 200000


def _greater_than(expr: str, threshold: object) -> str:
    """Build a ``>`` predicate that treats NaN as null, since Spark orders NaN above every number."""
    return f"nanvl({expr}, NULL) > double({threshold})"


def _amount_ratio(balance_column: str) -> str:
    """Build the amount-to-balance ratio. Division by zero gives infinity or NaN, as in IEEE arithmetic."""
    return f"IF({balance_column} = -1, amount * double('inf'), try_divide(amount, {balance_column} + 1))"


def _indicator(*conditions: str) -> str:
    return f"IF({' AND '.join(conditions)}, 1D, 0D)"


_HOUR = "pmod(step, 24)"
_DAY = "floor(step / 24)"
_IS_NIGHT = f"({_HOUR} >= {NIGHT_FROM} OR {_HOUR} <= {NIGHT_TO})"
_IS_HIGH_RISK_TYPE = f"txn_type IN ('{TRANSFER}', '{CASH_OUT}')"
_IS_LARGE_AMOUNT = _greater_than("amount", "large_amount")
_IS_ORIGIN_EMPTIED = "newbalanceorig = 0"
_IS_ORIGIN_FUNDED = _greater_than("oldbalanceorg", 0)

# Feature name -> SQL expression before imputation, in the order of the model's input vector.
_FEATURE_EXPRESSIONS = {
    "amount": "amount",
    "oldbalanceorg": "oldbalanceorg",
    "newbalanceorig": "newbalanceorig",
    "oldbalancedest": "oldbalancedest",
    "newbalancedest": "newbalancedest",
    "type_encoded": "double(type_code)",
    "is_transfer": _indicator(f"txn_type = '{TRANSFER}'"),
    "is_cashout": _indicator(f"txn_type = '{CASH_OUT}'"),
    "is_high_risk_type": _indicator(_IS_HIGH_RISK_TYPE),
    "hour_of_day": f"double({_HOUR})",
    # Days since the start of the log; does not reset at the end of a month.
    "day_of_month": f"double({_DAY})",
    "is_night_transaction": _indicator(_IS_NIGHT),
    "is_weekend": _indicator(f"pmod({_DAY}, 7) >= {WEEKEND_START_DAY}"),
    "dest_is_merchant": _indicator(f"startswith(namedest, '{MERCHANT_PREFIX}')"),
    "orig_is_merchant": _indicator(f"startswith(nameorig, '{MERCHANT_PREFIX}')"),
    "balance_change_orig": "newbalanceorig - oldbalanceorg",
    "balance_change_dest": "newbalancedest - oldbalancedest",
    "amount_to_balance_ratio_orig": _amount_ratio("oldbalanceorg"),
    "amount_to_balance_ratio_dest": _amount_ratio("oldbalancedest"),
    # Duplicates the sender's ratio, so it counts twice in distance calculations. Published models rely on this.
    "pct_balance_transferred": _amount_ratio("oldbalanceorg"),
    "drains_origin_account": _indicator(_IS_ORIGIN_FUNDED, _IS_ORIGIN_EMPTIED),
    "is_large_transaction": _indicator(_IS_LARGE_AMOUNT),
    # Both balance checks assume every payment type debits the sender and credits the receiver.
    "balance_mismatch_orig": _indicator(
        _greater_than("abs(oldbalanceorg - amount - newbalanceorig)", BALANCE_TOLERANCE)
    ),
    "balance_mismatch_dest": _indicator(
        _greater_than(
            "abs(oldbalancedest + amount - newbalancedest)", BALANCE_TOLERANCE
        )
    ),
    "high_value_to_zero": _indicator(
        _greater_than("amount", HIGH_VALUE_THRESHOLD), _IS_ORIGIN_EMPTIED
    ),
    "high_risk_large_amount": _indicator(_IS_HIGH_RISK_TYPE, _IS_LARGE_AMOUNT),
    "night_drain_interaction": _indicator(
        _IS_NIGHT, _IS_ORIGIN_FUNDED, _IS_ORIGIN_EMPTIED
    ),
}

FEATURE_NAMES = tuple(_FEATURE_EXPRESSIONS)
TYPE_FEATURES = ("type_encoded", "is_transfer", "is_cashout", "is_high_risk_type")
TIME_FEATURES = ("hour_of_day", "day_of_month", "is_night_transaction", "is_weekend")
PARTY_FEATURES = ("dest_is_merchant", "orig_is_merchant")
BALANCE_FEATURES = (
    "balance_change_orig",
    "balance_change_dest",
    "amount_to_balance_ratio_orig",
    "amount_to_balance_ratio_dest",
    "pct_balance_transferred",
)
INDICATOR_FEATURES = FEATURE_NAMES[FEATURE_NAMES.index("drains_origin_account") :]

_ALWAYS_FINITE = {
    *TYPE_FEATURES,
    *PARTY_FEATURES,
    *INDICATOR_FEATURES,
    "is_night_transaction",
    "is_weekend",
}


def _finite_or(expr: str, fallback: str) -> str:
    return f"IF(abs({expr}) < double('inf'), {expr}, {fallback})"


def feature(name: str, data_type: str = "double", repaired: bool = True) -> Column:
    """Return the named feature column. If ``repaired``, replace null and non-finite values with 0."""
    expr = _FEATURE_EXPRESSIONS[name]
    if repaired and name not in _ALWAYS_FINITE:
        expr = _finite_or(expr, "0D")
    return F.expr(f"CAST({expr} AS {data_type}) AS {name}")


def feature_array() -> Column:
    """Assemble the feature columns into a single array."""
    return F.expr(f"array({', '.join(FEATURE_NAMES)})")


def explode_features() -> Column:
    """Explode the ``features`` array into rows of ``position`` and ``value``.

    Arrays are never empty, but a non-outer explode would make Spark evaluate each one twice to check for that.
    """
    return F.posexplode_outer("features").alias("position", "value")


def feature_name() -> Column:
    """Look up the feature name for the zero-based ``position`` column."""
    return collection_literal(FEATURE_NAMES, "array<string>")[F.col("position")].alias(
        "feature"
    )


def day_index() -> Column:
    """Convert a payment's ``step`` (in hours) to a day index. Negative steps give negative days."""
    return F.expr(f"int({_DAY}) AS day_no")


def finite_or_null(column: str) -> Column:
    """Replace non-finite values in a column with null."""
    return F.expr(_finite_or(column, "NULL"))
