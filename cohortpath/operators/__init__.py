"""DataFrame-to-DataFrame building blocks: milestones, journeys, the flow graph, quantiles."""
