"""Order statistics: distributions, independence tests, approximate aggregates and sampling."""
