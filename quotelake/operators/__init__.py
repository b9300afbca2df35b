"""DataFrame -> DataFrame operators of the tick pipeline and its reports."""
