"""Column builders: scalar conversions, JSON codecs, text typing, words.

Everything here returns a ``Column`` made of built-in Spark expressions, so
it runs inside whole-stage code generation with no Python on executors.
"""
