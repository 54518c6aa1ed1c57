"""brandpulse: a Spark-native warehouse for brand engagement on social platforms.

Landed Facebook and Instagram post and comment items are flattened into staged
tables, loaded incrementally against a per-page cursor, labelled with ordered
keyword rules, shaped into a star schema, checked, and reported on.

Every operator is a DataFrame -> DataFrame function built from Spark SQL
expressions, so Catalyst prunes columns, pushes filters into the Parquet scan and
keeps the work inside whole-stage code generation.
"""

__version__ = "0.1.0"
