"""DataFrame -> DataFrame operators of the collection pipeline and its reports."""
