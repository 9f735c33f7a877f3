"""A synthetic retail dataset small enough to verify by hand."""

from tests.support import write_file

FILES = {
    "categories": 'category_id,category_name,description_text\n1,Tea,"Green,\nand black"\n',
    "customers": "customer_id,customer_name,contract_name,city,country\n1,Corner Cafe,Sam,Northby,Southland\n",
    "employees": "employee_id,last_name,first_name,birth_date,photo,notes\n1,Roe,Kim,1980-01-02,,\n2,Roe,Kim,,,\n",
    "order_headers": (
        "order_id,customer_id,employee_id,order_date,shipper_id\n"
        "1,1,1,2023-04-09,1\n2,2,2,2023-05-01 10:00:00,1\n3,1,1,2023-06-01,1\n"
    ),
    "order_details": "order_detail_id,order_id,product_id,quantity\n1,1,1,1\n2,1,1,3\n3,2,1,2\n4,99,1,1\n",
    "products": "product_id,product_name,suppliers_id,category_id,unit,price\n1,Sencha,1,1,tin,10.00\n",
    "shippers": "shipper_id,shipper_name\n1,Swift\n",
    "suppliers": "supplier_id,suppliers_name,city,country\n1,Leaf & Co,Eastby,Eastland\n",
}


def land_files(landing_dir, path_template):
    """Write each table's CSV under ``landing_dir``, formatting ``path_template`` with the table name."""
    for table, text in FILES.items():
        write_file(f"{landing_dir}/{path_template.format(table=table)}", text)
    return str(landing_dir)
