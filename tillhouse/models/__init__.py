"""The shop's data models as pure DataFrame functions: five staging views and six marts."""
