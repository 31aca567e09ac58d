"""Corpus preparation for language model training. The rest of the library does not depend on it.

Every operator treats each input row as one document, even if its id is null or duplicated, and
treats null text as an empty string. Empty input produces an empty result with the usual schema.

Per-document operators add columns to their input, overwriting any columns of the same name.
Operators that compare documents read only the id and text columns.
"""
