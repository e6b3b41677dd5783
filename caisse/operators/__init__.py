"""DataFrame -> DataFrame building blocks: line totals, report aggregates,
joins (with hot-key salting), ranking and top-k, validation rules and
approximate sketches."""
