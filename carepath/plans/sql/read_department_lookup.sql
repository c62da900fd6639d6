SELECT department, category, sub_category FROM department_category
