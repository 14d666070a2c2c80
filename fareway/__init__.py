"""fareway: a Spark-native warehouse for city bus operations.

Landed source rows (boardings, payments, trips, routes, buses) are appended to
raw tables, resolved to their newest version, and turned into reporting marts,
control checks and operational analytics, all as composable DataFrame
transformations.
"""
