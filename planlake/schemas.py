"""Spark schemas of the plan document and the inputs around it.

Every field is nullable so that dirty documents can be represented; the
validation operators decide what is acceptable.
"""

from __future__ import annotations

from pyspark.sql import types as T


def _strings(*names: str) -> list[T.StructField]:
    return [T.StructField(n, T.StringType()) for n in names]


COST = T.StructType(
    _strings("_org", "objectId", "objectType")
    + [T.StructField("deductible", T.DoubleType()), T.StructField("copay", T.DoubleType())]
)
SERVICE = T.StructType(_strings("_org", "objectId", "objectType", "name"))
LINK = T.StructType(
    _strings("_org", "objectId", "objectType")
    + [T.StructField("linkedService", SERVICE), T.StructField("planserviceCostShares", COST)]
)
PLAN = T.StructType(
    _strings("_org", "objectId", "objectType", "planType", "creationDate")
    + [T.StructField("planCostShares", COST), T.StructField("linkedPlanServices", T.ArrayType(LINK))]
)
PATCH = T.StructType(_strings("objectId", "objectType") + [T.StructField("linkedPlanServices", T.ArrayType(LINK))])

# Legacy shape: cost arrays and links that name their service by id.
LEGACY_PLAN = T.StructType(
    _strings("_org", "objectId", "objectType", "planType", "creationDate")
    + [
        T.StructField(
            "planCostShares",
            T.StructType(
                [
                    T.StructField(
                        "deductible",
                        T.ArrayType(T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("network", T.StringType())])),
                    ),
                    T.StructField(
                        "copay",
                        T.ArrayType(T.StructType([T.StructField("amount", T.DoubleType()), T.StructField("service", T.StringType())])),
                    ),
                ]
            ),
        ),
        T.StructField("linkedPlanServices", T.ArrayType(T.StructType(_strings("_org", "name", "linkedService")))),
    ]
)

HEADERS = T.ArrayType(T.StructType([T.StructField("key", T.StringType()), T.StructField("value", T.BinaryType())]))

# Dialect A plan events (one topic, dotted event types).
EVENT_A = T.StructType(
    _strings("eventType", "entityId", "planId", "timestamp", "source", "planType", "organization", "creationDate")
    + [
        T.StructField("planCostShares", COST),
        T.StructField("servicesCount", T.LongType()),
        T.StructField("updates", PLAN),
    ]
)
# Dialect B plan events (one topic per operation, whole documents).
EVENT_B = T.StructType(_strings("eventType", "timestamp", "planId") + [T.StructField("plan", PLAN)])
QUEUE_MESSAGE = T.StructType([T.StructField("type", T.StringType()), T.StructField("document", PLAN)])

# The five plan types the warehouse is seeded with: code, name, description.
SEED_PLAN_TYPES = [
    ("inNetwork", "In Network", "Services provided by in-network providers"),
    ("outOfNetwork", "Out of Network", "Services provided by out-of-network providers"),
    ("hmo", "HMO", "Health Maintenance Organization"),
    ("ppo", "PPO", "Preferred Provider Organization"),
    ("epo", "EPO", "Exclusive Provider Organization"),
]
# The one organisation the warehouse is seeded with: org id, name.
SEED_ORGANIZATION = ("example.com", "Example Healthcare Organization")

# Plan types the quality rules accept, case-sensitive.
VALID_PLAN_TYPES = ["inNetwork", "outOfNetwork", "hmo", "ppo", "epo"]
