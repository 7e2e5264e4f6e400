"""tessera: split keyed tables into range and column-group fragments and prove they fit back.

The library is a set of DataFrame-in, DataFrame-out operators driven by one declared
:class:`~tessera.layout.Layout` (key columns, a range column with named closed ranges, and
named column groups), plus jobs in :mod:`tessera.plans` that read tables from a folder, run
the operators, write their results and return a DataFrame.
"""

from tessera.layout import ColumnGroup, KeyRange, Layout, LayoutError

__all__ = ["ColumnGroup", "KeyRange", "Layout", "LayoutError"]
