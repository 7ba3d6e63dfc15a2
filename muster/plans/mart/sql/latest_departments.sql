-- uses: department_deliveries
FROM department_deliveries WHERE dt = (SELECT max(dt) FROM department_hierarchy)
