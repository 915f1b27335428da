"""Lead funnel stages and stage transitions."""
