"""Column expressions that use only Spark built-ins and work in any session time zone or ANSI mode.

The most commonly used ones are written as SQL strings. Each Column operator costs about twenty
Py4J calls into the JVM, which adds up to seconds per streaming micro-batch.
"""
