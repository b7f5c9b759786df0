"""DataFrame-to-DataFrame building blocks: range joins, mutations, the repricing rule, replay, review and checks."""
