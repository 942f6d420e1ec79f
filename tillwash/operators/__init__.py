"""DataFrame transformations, independent of storage paths.

``lookup``, ``quantiles``, ``as_of``, ``merging``, ``components`` and ``near_text`` are generic
building blocks that handle key skew. The other modules apply them to invoice lines. Parameters
named ``raw`` expect the raw schema, and those named ``lines`` expect the cleaned schema.
"""
