"""DataFrame-in, DataFrame-out operators driven by a :class:`~tessera.layout.Layout`."""
