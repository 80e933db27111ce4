"""DataFrame-to-DataFrame operators of the first-visit report and its companions."""
