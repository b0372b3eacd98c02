"""DataFrame -> DataFrame operators over lines, documents, messages and the store."""
