"""Column names, fixed codes and declared schemas of the transfer tables."""

from __future__ import annotations

# The six model inputs, in the order models are trained on them.
FEATURES = ("step", "amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest")

LABEL = "isFraud"
FLAG = "isFlaggedFraud"
KEY = "txn_id"
ARRIVAL = "received_at"
TYPE = "type"

# Fixed transfer type codes: CASH_OUT 1, PAYMENT 2, CASH_IN 3, TRANSFER 4, DEBIT 5.
# Models rely on them, so they never depend on which values occur in the data.
TYPE_CODES = {"CASH_OUT": 1, "PAYMENT": 2, "CASH_IN": 3, "TRANSFER": 4, "DEBIT": 5}

# Words shown for the 0/1 label: 1 is Fraud, 0 is Fair.
LABEL_WORDS = {1: "Fraud", 0: "Fair"}

# Pickup times are written like 9/1/2026 0:01:00 (month/day/year hour:minute:second).
PICKUP_TIME_FORMAT = "M/d/yyyy H:mm:ss"

# The feed's steps count hours from this instant: step s covers the hour that
# ends at FEED_EPOCH + s hours.
FEED_EPOCH = "2026-05-01 00:00:00"

TRANSFERS_DDL = (
    "txn_id BIGINT, step BIGINT, type STRING, amount DOUBLE, nameOrig STRING, "
    "oldbalanceOrg DOUBLE, newbalanceOrig DOUBLE, nameDest STRING, oldbalanceDest DOUBLE, "
    "newbalanceDest DOUBLE, isFraud INT, isFlaggedFraud INT, received_at TIMESTAMP_NTZ"
)

FRAUD_REPORTS_DDL = "txn_id BIGINT, isFraud INT, reported_at TIMESTAMP_NTZ, channel STRING"

PICKUPS_DDL = "date_time STRING, lat DOUBLE, lon DOUBLE, base STRING"

LABELLED_POINTS_DDL = "feature_1 DOUBLE, feature_2 DOUBLE, target INT"
