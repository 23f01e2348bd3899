"""Spark SQL expressions and DataFrame helpers shared by the operators.

Formulas are written as SQL strings because they read like the business rules and reach the JVM in
a single call. Building the same formula from ``Column`` objects takes one call per operator.
"""
