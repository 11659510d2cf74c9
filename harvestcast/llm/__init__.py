"""Operations for building language-model training data from document tables.

Each module holds one operation and the job that runs it over a whole table:
the job takes ``(spark, base)``, reads its tables under ``base`` and returns a
DataFrame.  Nothing in the rest of the library depends on this subpackage.
"""
