"""DataFrame transformations from search planning to marts, plus shared generic operators."""
