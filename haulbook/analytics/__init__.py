"""Fleet-wide analytics built on the reports: lanes, costs, monthly statements and the route network."""
