"""ledgerlens: subscription, product-usage and payment analytics on Spark DataFrames.

Operators are plain ``DataFrame -> DataFrame`` functions built from Spark's
built-in expressions, so Catalyst plans them, pushes filters and projections
into the scans, and runs them with whole-stage code generation.  Named jobs in
``ledgerlens.plans`` bind the operators to the raw tables.
"""

__version__ = "0.1.0"
