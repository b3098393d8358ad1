"""Column expressions.

These use only built-in functions, so rows stay in the JVM. They return null instead of failing on
malformed values, whether or not ANSI mode is enabled.
"""
