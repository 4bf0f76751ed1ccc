"""DataFrame transformations: cleaning, metrics, flows, series, forecasts and stores."""
