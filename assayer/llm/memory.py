"""Utilities for keeping long-running processes within container memory limits."""

import ctypes
import sys

import pyarrow as pa
from py4j.protocol import Py4JError
from pyspark.sql import SparkSession


def release_freed_memory() -> None:
    """Release memory freed by Arrow and NumPy to the OS. Workers are reused, so peak usage would otherwise accumulate."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        malloc_trim(0)


def trim_native_memory(spark: SparkSession) -> bool:
    """Release the driver JVM's freed native memory to the OS, equivalent to ``jcmd System.trim_native_heap``.

    Planning hundreds of queries leaves hundreds of megabytes free in the C allocator. This memory is off-heap but
    still counts against the container limit. Returns False if the JVM does not support the command.
    """
    java = spark._jvm.java
    new_array = spark.sparkContext._gateway.new_array
    mbean_name = spark._jvm.javax.management.ObjectName(
        "com.sun.management:type=DiagnosticCommand"
    )
    # The platform MBean server's class is not accessible, so it can only be called through its interface.
    interface = java.lang.Class.forName("javax.management.MBeanServerConnection")
    [invoke_method] = (
        method for method in interface.getMethods() if method.getName() == "invoke"
    )
    arguments = new_array(java.lang.Object, 4)
    arguments[0], arguments[1] = mbean_name, "systemTrimNativeHeap"
    try:
        invoke_method.invoke(
            java.lang.management.ManagementFactory.getPlatformMBeanServer(), arguments
        )
    except Py4JError:
        return False
    return True
