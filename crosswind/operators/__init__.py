"""DataFrame-to-DataFrame transformations.

Operators do not read input paths or write result tables. Those that iterate or reuse an intermediate result
eagerly materialize it in the shared workspace; all others are lazy.
"""
