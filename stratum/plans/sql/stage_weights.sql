SELECT region, desk, target_allocation FROM desk_targets
