"""Banking warehouse analytics on Spark.

Loads ledger files into typed detail tables, deduplicates and merges
versioned records, repairs breaks in daily balances and builds reporting
marts, all as Spark DataFrame plans.
"""

__version__ = "0.1.0"
