"""DataFrame-to-DataFrame operators: filters, ranking, aggregations, paging,
geo search and keyed changes."""
