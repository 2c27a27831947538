"""DataFrame-to-DataFrame transformations, independent of where tables are stored.

A parameter named `panel` takes raw rows, which may include duplicates. One named `days` or
`features` takes one row per series and date.
"""
