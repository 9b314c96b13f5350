"""DataFrame-to-DataFrame operators: lookbacks, filters, joins, preparation, stores."""
