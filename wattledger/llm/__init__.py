"""Operators that prepare training data for language models. Nothing else in the library depends on them.

All operators follow the same conventions. Null text is treated as an empty string. Words are delimited by ASCII
whitespace. An operator reads only the columns it names, so other columns never affect it. Any column it adds to its
input overwrites an existing column of the same name.
"""
