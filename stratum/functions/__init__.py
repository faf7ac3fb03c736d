"""Column-level helpers: scalar text, number and date functions (``scalar``), JSON documents
(``documents``) and deterministic text scoring (``text``)."""
