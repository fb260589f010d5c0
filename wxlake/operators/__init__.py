"""Reusable DataFrame operators.

* ``readings``: usable rows and latest daily values per station, date and element.
* ``versions``: copies and preferred versions of observation rows.
* ``stations``: unique stations, size-checked broadcast and the station join.
* ``runs``: runs of consecutive days and gaps between reported days.
* ``geo``: grid-cell neighbour search, nearest neighbours, connected components.
* ``skew``: salted joins and copy collapsing for keys that hold many rows.
"""
