"""Jobs: each function takes a session and the folder holding the raw tables."""

from lakeworks.plans import (
    baskets,
    clickstream,
    employees,
    finance,
    houses,
    lakehouse,
    normality,
    transactions,
    warehouse,
)

ALL_MODULES = [baskets, clickstream, employees, finance, houses, lakehouse, normality, transactions, warehouse]
