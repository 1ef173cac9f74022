"""DataFrame-to-DataFrame operators: decoding, transforms, aggregates, windows, order, lateness, joins."""
