"""Text corpus preprocessing for language model training.

Operators take and return DataFrames; ``jobs`` applies each of them to a directory of tables.
Operators that annotate documents preserve all input rows and columns, including duplicate rows.
An output column replaces any input column of the same name, and no other names are reserved.
Empty input produces an empty result with the same columns.

Nothing else in the library depends on this package.
"""

from civicmart.runtime.shipping import pickle_module_by_value

pickle_module_by_value(__name__)
