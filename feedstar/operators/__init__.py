"""DataFrame -> DataFrame steps of the loader and its reports."""
