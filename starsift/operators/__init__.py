"""DataFrame transformations designed to be chained with ``df.transform``."""
