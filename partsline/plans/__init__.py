"""Jobs: compositions of sources, functions and operators into the shop's workflows."""
