"""DataFrame -> DataFrame operators of the silver, typed and gold layers."""
