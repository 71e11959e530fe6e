"""Pipeline jobs that build Bronze, Silver and Gold from source files, plus exports and charts."""
