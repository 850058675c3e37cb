"""Comparison of frames as multisets of rows."""


def rows_of(df):
    """Rows as a sorted list of tuples, None sorting first, for multiset
    comparison."""
    return sorted((tuple(r) for r in df.collect()), key=lambda t: [(x is not None, str(x)) for x in t])
