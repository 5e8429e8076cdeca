"""DataFrame operators: scope, hierarchy, readings, shifts, activity and analytics."""
