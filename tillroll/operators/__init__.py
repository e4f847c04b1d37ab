"""DataFrame-to-DataFrame building blocks: flattening, keyed merges, the sales fact and marts."""
